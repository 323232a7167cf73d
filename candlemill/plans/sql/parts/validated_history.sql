{{validated: (SELECT *, NULL::VARCHAR AS fault FROM history_rows)}}
