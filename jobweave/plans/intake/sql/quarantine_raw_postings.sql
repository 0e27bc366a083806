SELECT record_id, source_platform, reasons, count(*) AS copies FROM judged_rows WHERE reasons != '' GROUP BY ALL
