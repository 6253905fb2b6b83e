SELECT string_agg(chr(point::INTEGER), '') AS characters
FROM range(1, 12289) AS code (point)
WHERE regexp_matches(chr(point::INTEGER), '[\t-\r\x{85}\pZ]')
