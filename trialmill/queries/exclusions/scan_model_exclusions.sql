-- variant: csv_files = model_csv_files
-- uses: csv_cells
SELECT path, row_idx, column_name, task, nullif(cell, '') AS cell
FROM csv_cells JOIN task_catalog
ON string_split(path, '/')[-3:] = [
    label || '_lev1_output',
    'task_' || label || '_rtmodel_' || if(label IN ('WATT3', 'CCTHot'), 'no_rt', 'rt_centered'),
    'excluded_subject.csv']
WHERE label NOT IN ('surveyMedley', 'rest')
