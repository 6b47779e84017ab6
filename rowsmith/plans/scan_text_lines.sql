-- The landed lines, one record per line.
SELECT value FROM datashare_lines
