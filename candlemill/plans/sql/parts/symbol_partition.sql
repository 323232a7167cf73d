(('0x' || substr(md5(symbol), 1, 8))::BIGINT % 4)::INT
