SELECT line_no, open, high, low, close, error FROM ({{validated_history}})
