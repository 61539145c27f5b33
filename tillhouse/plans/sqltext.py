"""Expressions shared by the reference SQL kept beside each job."""

# DuckDB has no title case; this splits into letter/digit runs and cases each.
TITLE_CASE_SQL = ("array_to_string(list_transform(regexp_extract_all({c}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
                  "lambda x: upper(x[1]) || lower(x[2:])), '')")


# Population parsing in DuckDB: whole part plus one when the first fractional
# digit is 5 or more, only for plain unsigned decimals.
POPULATION_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST("
                  "TRY_CAST(regexp_extract({c}, '^([0-9]+)', 1) AS HUGEINT) + "
                  "CASE WHEN regexp_extract({c}, '^[0-9]+\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END AS BIGINT) END")
