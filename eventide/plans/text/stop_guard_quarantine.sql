-- Lines flagged when they start with lower-case stop.
SELECT line_id, line, starts_with(line, 'stop') AS quarantined FROM text_lines
