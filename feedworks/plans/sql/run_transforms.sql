SELECT table_name, row_count FROM ${resume_rebuild}
