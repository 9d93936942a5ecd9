-- uses: cohort_events
SELECT DISTINCT task, level
FROM (SELECT task, unnest(CASE task
          WHEN 'stroop' THEN [trial_type]
          WHEN 'DPX' THEN [trial_type]
          WHEN 'twoByTwo' THEN [switch_type]
          WHEN 'WATT' THEN [condition]
          WHEN 'ANT' THEN ['spatial_' || flanker_type, 'double_' || flanker_type]
          WHEN 'stopSignal' THEN ['go', 'stop_failure']
          WHEN 'motorSelectiveStop'
              THEN ['crit_go', 'crit_stop_failure', 'noncrit_signal', 'noncrit_nosignal']
          WHEN 'discountFix' THEN ['smaller_sooner', 'larger_later'] END) AS level
      FROM cohort_events)
WHERE level IS NOT NULL
