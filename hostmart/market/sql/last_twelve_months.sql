SELECT * FROM listing_months QUALIFY date_diff('month', month_start, max(month_start) OVER ()) < 12
