CASE WHEN json_type(CASE WHEN json_valid($1) THEN $1 END) = 'OBJECT' THEN $1 END
