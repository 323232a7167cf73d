CASE WHEN regexp_full_match($1, '(?i) *([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?) *')
     THEN TRY_CAST(trim($1) AS DOUBLE) END
