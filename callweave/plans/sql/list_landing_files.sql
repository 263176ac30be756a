SELECT file_name, strlen(file_text) AS size_bytes, md5(file_text) AS checksum FROM landing_files
