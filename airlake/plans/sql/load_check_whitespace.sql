-- Loaded hex codes that change length when spaces are trimmed.
WITH master_fields AS (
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
           NULLIF(trim(parts[13], ' '), '') AS f13,
           NULLIF(trim(parts[14], ' '), '') AS f14,
           NULLIF(trim(parts[15], ' '), '') AS f15,
           NULLIF(trim(parts[16], ' '), '') AS f16,
           NULLIF(trim(parts[17], ' '), '') AS f17,
           NULLIF(trim(parts[18], ' '), '') AS f18,
           NULLIF(trim(parts[19], ' '), '') AS f19,
           NULLIF(trim(parts[20], ' '), '') AS f20,
           NULLIF(trim(parts[21], ' '), '') AS f21,
           NULLIF(trim(parts[22], ' '), '') AS f22,
           NULLIF(trim(parts[23], ' '), '') AS f23,
           NULLIF(trim(parts[24], ' '), '') AS f24,
           NULLIF(trim(parts[25], ' '), '') AS f25,
           NULLIF(trim(parts[26], ' '), '') AS f26,
           NULLIF(trim(parts[27], ' '), '') AS f27,
           NULLIF(trim(parts[28], ' '), '') AS f28,
           NULLIF(trim(parts[29], ' '), '') AS f29,
           NULLIF(trim(parts[30], ' '), '') AS f30,
           NULLIF(trim(parts[31], ' '), '') AS f31,
           NULLIF(trim(parts[32], ' '), '') AS f32,
           NULLIF(trim(parts[33], ' '), '') AS f33,
           NULLIF(trim(parts[34], ' '), '') AS f34
    FROM (SELECT line_no, line, string_split(line, ',') AS parts FROM registry_master_lines WHERE line_no > 1)
),
master_checked AS (
    SELECT line_no, line, ((f4 IS NOT NULL AND (CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END) IS NULL) OR (f6 IS NOT NULL AND (CASE WHEN regexp_full_match(f6, '[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END) IS NULL) OR (f14 IS NOT NULL AND (CASE WHEN regexp_full_match(f14, '[0-9]+') THEN TRY_CAST(f14 AS BIGINT) END) IS NULL) OR (f16 IS NOT NULL AND (CASE WHEN regexp_full_match(f16, '[0-9]{8}') THEN CAST(try_strptime(f16, '%Y%m%d') AS DATE) WHEN regexp_full_match(f16, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f16, '%Y-%m-%d') AS DATE) END) IS NULL) OR (f17 IS NOT NULL AND (CASE WHEN regexp_full_match(f17, '[0-9]{8}') THEN CAST(try_strptime(f17, '%Y%m%d') AS DATE) WHEN regexp_full_match(f17, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f17, '%Y-%m-%d') AS DATE) END) IS NULL) OR (f20 IS NOT NULL AND (CASE WHEN regexp_full_match(f20, '[0-9]+') THEN TRY_CAST(f20 AS BIGINT) END) IS NULL) OR (f22 IS NOT NULL AND (CASE WHEN regexp_full_match(f22, '[0-9]+') THEN TRY_CAST(f22 AS BIGINT) END) IS NULL) OR (f24 IS NOT NULL AND (CASE WHEN regexp_full_match(f24, '[0-9]{8}') THEN CAST(try_strptime(f24, '%Y%m%d') AS DATE) WHEN regexp_full_match(f24, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f24, '%Y-%m-%d') AS DATE) END) IS NULL) OR (f30 IS NOT NULL AND (CASE WHEN regexp_full_match(f30, '[0-9]{8}') THEN CAST(try_strptime(f30, '%Y%m%d') AS DATE) WHEN regexp_full_match(f30, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f30, '%Y-%m-%d') AS DATE) END) IS NULL) OR (f31 IS NOT NULL AND (CASE WHEN regexp_full_match(f31, '[0-9]+') THEN TRY_CAST(f31 AS BIGINT) END) IS NULL)) AS bad,
           f1 AS n_number,
           f2 AS serial_number,
           f3 AS mfr_mdl_code,
           CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS eng_mfr_mdl,
           f5 AS year_mfr,
           CASE WHEN regexp_full_match(f6, '[0-9]+') THEN TRY_CAST(f6 AS BIGINT) END AS type_registrant,
           f7 AS name,
           f8 AS street,
           f9 AS street2,
           f10 AS city,
           f11 AS state,
           f12 AS zip_code,
           f13 AS region,
           CASE WHEN regexp_full_match(f14, '[0-9]+') THEN TRY_CAST(f14 AS BIGINT) END AS county,
           f15 AS country,
           CASE WHEN regexp_full_match(f16, '[0-9]{8}') THEN CAST(try_strptime(f16, '%Y%m%d') AS DATE) WHEN regexp_full_match(f16, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f16, '%Y-%m-%d') AS DATE) END AS last_action_date,
           CASE WHEN regexp_full_match(f17, '[0-9]{8}') THEN CAST(try_strptime(f17, '%Y%m%d') AS DATE) WHEN regexp_full_match(f17, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f17, '%Y-%m-%d') AS DATE) END AS cert_issue_date,
           f18 AS certification,
           f19 AS aircraft_type,
           CASE WHEN regexp_full_match(f20, '[0-9]+') THEN TRY_CAST(f20 AS BIGINT) END AS engine_type,
           f21 AS status_code,
           CASE WHEN regexp_full_match(f22, '[0-9]+') THEN TRY_CAST(f22 AS BIGINT) END AS mode_s_code,
           f23 AS fract_owner,
           CASE WHEN regexp_full_match(f24, '[0-9]{8}') THEN CAST(try_strptime(f24, '%Y%m%d') AS DATE) WHEN regexp_full_match(f24, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f24, '%Y-%m-%d') AS DATE) END AS air_worth_date,
           f25 AS other_names_1,
           f26 AS other_names_2,
           f27 AS other_names_3,
           f28 AS other_names_4,
           f29 AS other_names_5,
           CASE WHEN regexp_full_match(f30, '[0-9]{8}') THEN CAST(try_strptime(f30, '%Y%m%d') AS DATE) WHEN regexp_full_match(f30, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f30, '%Y-%m-%d') AS DATE) END AS expiration_date,
           CASE WHEN regexp_full_match(f31, '[0-9]+') THEN TRY_CAST(f31 AS BIGINT) END AS unique_id,
           f32 AS kit_mfr,
           f33 AS kit_model,
           f34 AS mode_s_hex_code
    FROM master_fields
),
master AS (SELECT n_number, serial_number, mfr_mdl_code, eng_mfr_mdl, year_mfr, type_registrant, name, street, street2, city, state, zip_code, region, county, country, last_action_date, cert_issue_date, certification, aircraft_type, engine_type, status_code, mode_s_code, fract_owner, air_worth_date, other_names_1, other_names_2, other_names_3, other_names_4, other_names_5, expiration_date, unique_id, kit_mfr, kit_model, mode_s_hex_code FROM master_checked WHERE NOT bad)
SELECT mode_s_hex_code, CAST(length(mode_s_hex_code) AS INTEGER) AS code_len,
       CAST(length(trim(mode_s_hex_code, ' ')) AS INTEGER) AS trimmed_len
FROM master WHERE mode_s_hex_code IS NOT NULL AND length(mode_s_hex_code) <> length(trim(mode_s_hex_code, ' '))
