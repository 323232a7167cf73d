SELECT line_no, volume, error FROM ({{validated_history}})
