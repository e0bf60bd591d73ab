-- Engine lines by position.
WITH engines_fields AS (
    SELECT line_no, line,
           NULLIF(trim(parts[1], ' '), '') AS f1,
           NULLIF(trim(parts[2], ' '), '') AS f2,
           NULLIF(trim(parts[3], ' '), '') AS f3,
           NULLIF(trim(parts[4], ' '), '') AS f4,
           NULLIF(trim(parts[5], ' '), '') AS f5,
           NULLIF(trim(parts[6], ' '), '') AS f6
    FROM (SELECT line_no, line, string_split(line, ',') AS parts FROM registry_engine_lines WHERE line_no > 1)
),
engines_checked AS (
    SELECT line_no, line, ((f4 IS NOT NULL AND (CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END) IS NULL) OR (f5 IS NOT NULL AND (CASE WHEN regexp_full_match(f5, '[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END) IS NULL) OR (f6 IS NOT NULL AND (CASE WHEN regexp_full_match(f6, '[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END) IS NULL)) AS bad,
           f1 AS code,
           f2 AS mfr,
           f3 AS model,
           CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS type,
           CASE WHEN regexp_full_match(f5, '[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS horsepower,
           CASE WHEN regexp_full_match(f6, '[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END AS thrust
    FROM engines_fields
),
engines AS (SELECT code, mfr, model, type, horsepower, thrust FROM engines_checked WHERE NOT bad)
SELECT * FROM engines
