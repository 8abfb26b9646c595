-- Distinct districts in binary order.
SELECT DISTINCT District FROM crop_panel ORDER BY District
