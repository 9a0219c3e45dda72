-- Generations by their last birth year.
WITH generations (last_year, name) AS (
    VALUES (1945, 'Silent Generation'), (1964, 'Baby-boomers'), (1980, 'Generation X'),
           (1996, 'Generation Y'), (2010, 'Generation Z'), ('infinity'::DOUBLE, 'Generation Alpha')
)
SELECT
    user_id,
    2023 - birth_year AS age,
    (SELECT arg_min(name, last_year) FROM generations WHERE birth_year <= last_year) AS generation
FROM bank_users
