-- Every month with its quarter label.
SELECT date_id, full_date, strftime(full_date, '%Y') || '-Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_label
FROM cpi_months
