json_extract_string(doc, '$.*')[list_position(list_transform(json_keys(doc), lambda name: lower(name)), '$1')]
