SELECT course_code, roster_file, activities, possible_points FROM possible
