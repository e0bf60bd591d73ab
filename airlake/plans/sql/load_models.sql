-- Aircraft model lines by position.
WITH models_fields AS (
    SELECT line_no, line,
           NULLIF(trim(parts[1], ' '), '') AS f1,
           NULLIF(trim(parts[2], ' '), '') AS f2,
           NULLIF(trim(parts[3], ' '), '') AS f3,
           NULLIF(trim(parts[4], ' '), '') AS f4,
           NULLIF(trim(parts[5], ' '), '') AS f5,
           NULLIF(trim(parts[6], ' '), '') AS f6,
           NULLIF(trim(parts[7], ' '), '') AS f7,
           NULLIF(trim(parts[8], ' '), '') AS f8,
           NULLIF(trim(parts[9], ' '), '') AS f9,
           NULLIF(trim(parts[10], ' '), '') AS f10,
           NULLIF(trim(parts[11], ' '), '') AS f11,
           NULLIF(trim(parts[12], ' '), '') AS f12,
           NULLIF(trim(parts[13], ' '), '') AS f13
    FROM (SELECT line_no, line, string_split(line, ',') AS parts FROM registry_model_lines WHERE line_no > 1)
),
models_checked AS (
    SELECT line_no, line, ((f7 IS NOT NULL AND (CASE WHEN regexp_full_match(f7, '[0-9]+') THEN TRY_CAST(f7 AS BIGINT) END) IS NULL) OR (f8 IS NOT NULL AND (CASE WHEN regexp_full_match(f8, '[0-9]+') THEN TRY_CAST(f8 AS BIGINT) END) IS NULL) OR (f9 IS NOT NULL AND (CASE WHEN regexp_full_match(f9, '[0-9]+') THEN TRY_CAST(f9 AS BIGINT) END) IS NULL)) AS bad,
           f1 AS code,
           f2 AS mfr,
           f3 AS model,
           f4 AS type_acft,
           f5 AS type_eng,
           f6 AS ac_cat,
           CASE WHEN regexp_full_match(f7, '[0-9]+') THEN TRY_CAST(f7 AS BIGINT) END AS build_cert_ind,
           CASE WHEN regexp_full_match(f8, '[0-9]+') THEN TRY_CAST(f8 AS BIGINT) END AS no_eng,
           CASE WHEN regexp_full_match(f9, '[0-9]+') THEN TRY_CAST(f9 AS BIGINT) END AS no_seats,
           f10 AS ac_weight,
           f11 AS speed,
           f12 AS tc_data_sheet,
           f13 AS tc_data_holder
    FROM models_fields
),
models AS (SELECT code, mfr, model, type_acft, type_eng, ac_cat, build_cert_ind, no_eng, no_seats, ac_weight, speed, tc_data_sheet, tc_data_holder FROM models_checked WHERE NOT bad)
SELECT * FROM models
