SELECT task FROM task_catalog WHERE false
