SELECT DISTINCT * EXCLUDE (reasons) FROM judged_rows WHERE reasons = ''
