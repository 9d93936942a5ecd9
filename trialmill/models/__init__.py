"""Models fitted to behavioural and scan quality data."""
