SELECT replace(line, '::', chr(9)) AS line FROM rating_lines
