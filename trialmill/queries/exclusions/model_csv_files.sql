SELECT path, content FROM model_files
