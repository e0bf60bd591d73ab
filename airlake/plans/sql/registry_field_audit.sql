-- Fields of the registry files that are missing, blank, unconvertible or padded with hidden white space.
WITH columns (file, position, column_name, kind) AS (VALUES
    ('master', 1, 'n_number', 'string'),
    ('master', 2, 'serial_number', 'string'),
    ('master', 3, 'mfr_mdl_code', 'string'),
    ('master', 4, 'eng_mfr_mdl', 'integer'),
    ('master', 5, 'year_mfr', 'string'),
    ('master', 6, 'type_registrant', 'integer'),
    ('master', 7, 'name', 'string'),
    ('master', 8, 'street', 'string'),
    ('master', 9, 'street2', 'string'),
    ('master', 10, 'city', 'string'),
    ('master', 11, 'state', 'string'),
    ('master', 12, 'zip_code', 'string'),
    ('master', 13, 'region', 'string'),
    ('master', 14, 'county', 'integer'),
    ('master', 15, 'country', 'string'),
    ('master', 16, 'last_action_date', 'date'),
    ('master', 17, 'cert_issue_date', 'date'),
    ('master', 18, 'certification', 'string'),
    ('master', 19, 'aircraft_type', 'string'),
    ('master', 20, 'engine_type', 'integer'),
    ('master', 21, 'status_code', 'string'),
    ('master', 22, 'mode_s_code', 'integer'),
    ('master', 23, 'fract_owner', 'string'),
    ('master', 24, 'air_worth_date', 'date'),
    ('master', 25, 'other_names_1', 'string'),
    ('master', 26, 'other_names_2', 'string'),
    ('master', 27, 'other_names_3', 'string'),
    ('master', 28, 'other_names_4', 'string'),
    ('master', 29, 'other_names_5', 'string'),
    ('master', 30, 'expiration_date', 'date'),
    ('master', 31, 'unique_id', 'integer'),
    ('master', 32, 'kit_mfr', 'string'),
    ('master', 33, 'kit_model', 'string'),
    ('master', 34, 'mode_s_hex_code', 'string'),
    ('models', 1, 'code', 'string'),
    ('models', 2, 'mfr', 'string'),
    ('models', 3, 'model', 'string'),
    ('models', 4, 'type_acft', 'string'),
    ('models', 5, 'type_eng', 'string'),
    ('models', 6, 'ac_cat', 'string'),
    ('models', 7, 'build_cert_ind', 'integer'),
    ('models', 8, 'no_eng', 'integer'),
    ('models', 9, 'no_seats', 'integer'),
    ('models', 10, 'ac_weight', 'string'),
    ('models', 11, 'speed', 'string'),
    ('models', 12, 'tc_data_sheet', 'string'),
    ('models', 13, 'tc_data_holder', 'string'),
    ('engines', 1, 'code', 'string'),
    ('engines', 2, 'mfr', 'string'),
    ('engines', 3, 'model', 'string'),
    ('engines', 4, 'type', 'integer'),
    ('engines', 5, 'horsepower', 'integer'),
    ('engines', 6, 'thrust', 'integer')
),
records AS (
    SELECT 'master' AS file, string_split(line, ',') AS parts FROM registry_master_lines WHERE line_no > 1
    UNION ALL SELECT 'models', string_split(line, ',') FROM registry_model_lines WHERE line_no > 1
    UNION ALL SELECT 'engines', string_split(line, ',') FROM registry_engine_lines WHERE line_no > 1
),
fields AS (
    SELECT c.*, r.parts IS NOT NULL AS present, trim(r.parts[c.position], ' ') AS field
    FROM columns c LEFT JOIN records r USING (file)
)
SELECT file, position, column_name,
       count(*) FILTER (present) AS records,
       count(*) FILTER (present AND field IS NULL) AS missing,
       count(*) FILTER (field = '') AS blank,
       count(*) FILTER (field <> '' AND CASE kind
           WHEN 'integer' THEN NOT regexp_full_match(field, '[0-9]+') OR TRY_CAST(field AS BIGINT) IS NULL
           WHEN 'date' THEN CASE
               WHEN regexp_full_match(field, '[0-9]{8}') THEN try_strptime(field, '%Y%m%d') IS NULL
               WHEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(field, '%Y-%m-%d') IS NULL
               ELSE true END
           ELSE false END) AS unconvertible,
       count(*) FILTER (regexp_matches(field, '^[\s\x0B\x{85}\p{Z}]|[\s\x0B\x{85}\p{Z}]$')) AS hidden_space
FROM fields GROUP BY ALL
