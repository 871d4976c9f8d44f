SELECT course_code, file_name, snapshot_time, uploads, first_uploaded_at, last_uploaded_at, lag_hours FROM ulag
