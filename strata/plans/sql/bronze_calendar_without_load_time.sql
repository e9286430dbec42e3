-- bronze_calendar without its load and processing times, which no input fixes (DuckDB dialect).
SELECT date, year, day_name, quarter, week_of_year, file_name AS _source_file FROM calendar
