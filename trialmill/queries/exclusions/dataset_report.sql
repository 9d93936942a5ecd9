-- uses: dataset_completeness, task_retention
SELECT unnest(['completed datasets', 'fully dropped datasets', 'partial datasets', 'total'])
           AS name,
       unnest([0, 1, 2, 3]) AS row_order,
       unnest([n_complete, n_empty, n_partial, n_subjects])::DOUBLE AS value
FROM dataset_completeness
UNION ALL
SELECT task || unnest([' dropped', ' kept', ' percentage kept']),
       unnest([1, 2, 3]) + 3 * list_position(
           ['ANT', 'discountFix', 'DPX', 'motorSelectiveStop', 'stopSignal', 'twoByTwo', 'stroop',
            'WATT', 'CCTHot', 'surveyMedley'], task),
       unnest([n_dropped, n_kept, share_kept])
FROM task_retention
