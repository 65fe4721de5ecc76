-- Group 5 over month ids 300 to 350.
SELECT * FROM cpi_facts WHERE group_id = 5 AND date_id BETWEEN 300 AND 350
