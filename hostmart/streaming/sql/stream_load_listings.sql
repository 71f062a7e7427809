SELECT * FROM first_arrivals
