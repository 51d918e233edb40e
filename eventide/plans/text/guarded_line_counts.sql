-- Running count per whole line text, guard lines left out.
SELECT line_id, line, count(*) OVER (PARTITION BY line ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS running_count
FROM text_lines WHERE NOT starts_with(line, 'stop')
