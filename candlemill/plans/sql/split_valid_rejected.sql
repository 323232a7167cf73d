SELECT line_no, topic, error FROM ({{publish_job}})
