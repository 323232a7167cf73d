CASE WHEN regexp_matches($1, '^ *\d{4}-\d\d?-\d\d?($|[ T])') AND NOT regexp_matches($1, '^ *0000')
     THEN TRY_CAST(regexp_extract($1, '\d+-\d+-\d+') AS DATE) END
