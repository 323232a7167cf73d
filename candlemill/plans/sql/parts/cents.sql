round(($1)::VARCHAR::DECIMAL(38, 20), 2)
