-- Total per whole line text, guard lines left out.
SELECT line, count(*) AS total FROM text_lines WHERE NOT starts_with(line, 'stop') GROUP BY line
