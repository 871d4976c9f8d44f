SELECT course_code, file_name, zone, snapshot_time, problem FROM ptimes2
