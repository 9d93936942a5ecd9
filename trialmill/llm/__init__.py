"""Text corpus preparation for language-model training. See ``README.md`` in this directory."""
