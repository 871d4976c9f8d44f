SELECT course_code, roster_file, activity, max_points, position FROM ract
