SELECT kind, course_code, file_name, position, header, normalized, role, max_points FROM hc
