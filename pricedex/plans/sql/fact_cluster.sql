-- The clustered fact table holds exactly the rows of the facts.
SELECT * FROM cpi_facts
