SELECT * EXCLUDE (delivery_date, source_file, line_no) FROM first_arrivals
