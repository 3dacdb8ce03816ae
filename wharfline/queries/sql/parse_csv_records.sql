SELECT config_id, file_path, names AS column_names, texts AS field_values FROM deliveries JOIN csv_records USING (body)
