SELECT line_no, date, error FROM ({{validated_history}}) WHERE error = 'bad_symbol'
