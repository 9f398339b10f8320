SELECT DISTINCT seq, lower(trim(letter)) AS letter, number FROM letter_numbers
WHERE regexp_full_match(lower(trim(letter)), '[a-z]') AND number IS NOT NULL
