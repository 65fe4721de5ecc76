-- Export lines whose value text is a plain unsigned decimal number, repeats kept.
SELECT * FROM cpi_export_lines WHERE coalesce(regexp_matches(value_text, '^[0-9]+(\.[0-9]+)?$'), false)
