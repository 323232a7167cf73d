(sign(sum($1)) * ((2 * abs(sum($1)) + count(*)) // (2 * count(*))))
