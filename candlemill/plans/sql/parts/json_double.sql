CASE WHEN json_type(doc, '$.$1') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.$1' AS DOUBLE) END
