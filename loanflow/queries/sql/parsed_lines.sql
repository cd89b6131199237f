-- Every servicer line with its outcome and, if loaded, its typed values.
WITH records AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS record
    FROM snapshot_lines
),
cut AS (
    SELECT
        *,
        regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS f
    FROM records
),
typed AS (
    SELECT
        *,
        well_formed AND f = [
            'cust', 'year', 'mth', 'unit', 'ccy', 'type', 'stage', 'poci',
            'gca', 'bal', 'ecl', 'wof', 'pryr', 'prlt'
        ] AS is_header,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL) FOR x IN f] AS whole,
        [
            TRY_CAST(
                if(regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), x, NULL)
                AS DECIMAL(38, 12)
            ) FOR x IN f
        ] AS exact,
        TRY_CAST(whole[1] AS BIGINT) AS cust,
        TRY_CAST(whole[2] AS INT) AS year,
        TRY_CAST(whole[3] AS INT) AS mth,
        TRY_CAST(whole[4] AS BIGINT) AS unit,
        nullif(f[5], 'NA') AS ccy,
        nullif(f[6], 'NA') AS type,
        TRY_CAST(whole[7] AS INT) AS stage,
        nullif(f[8], 'NA') AS poci,
        TRY_CAST(exact[9] AS DECIMAL(18, 2)) AS gca,
        TRY_CAST(exact[10] AS DECIMAL(18, 2)) AS bal,
        TRY_CAST(exact[11] AS DECIMAL(18, 2)) AS ecl,
        TRY_CAST(exact[12] AS DECIMAL(18, 2)) AS wof,
        TRY_CAST(exact[13] AS DECIMAL(18, 2)) AS pryr,
        TRY_CAST(exact[14] AS DECIMAL(18, 2)) AS prlt
    FROM cut
),
judged AS (
    SELECT
        *,
        arg_min(is_header, line_no) OVER (PARTITION BY file_name) AS header_ok,
        [
            CASE WHEN cust IS NULL AND f[1] NOT IN ('', 'NA') THEN 'bad_cust' END,
            CASE WHEN year IS NULL AND f[2] NOT IN ('', 'NA') THEN 'bad_year' END,
            CASE WHEN mth IS NULL AND f[3] NOT IN ('', 'NA') THEN 'bad_mth' END,
            CASE WHEN unit IS NULL AND f[4] NOT IN ('', 'NA') THEN 'bad_unit' END,
            CASE WHEN stage IS NULL AND f[7] NOT IN ('', 'NA') THEN 'bad_stage' END,
            CASE WHEN gca IS NULL AND f[9] NOT IN ('', 'NA') THEN 'bad_gca' END,
            CASE WHEN bal IS NULL AND f[10] NOT IN ('', 'NA') THEN 'bad_bal' END,
            CASE WHEN ecl IS NULL AND f[11] NOT IN ('', 'NA') THEN 'bad_ecl' END,
            CASE WHEN wof IS NULL AND f[12] NOT IN ('', 'NA') THEN 'bad_wof' END,
            CASE WHEN pryr IS NULL AND f[13] NOT IN ('', 'NA') THEN 'bad_pryr' END,
            CASE WHEN prlt IS NULL AND f[14] NOT IN ('', 'NA') THEN 'bad_prlt' END
        ] AS misfits
    FROM typed
)
SELECT
    file_name, cust, year, mth, unit, ccy, type, stage, poci, gca, bal, ecl, wof, pryr, prlt,
    header_ok,
    line_text,
    CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN record = '' OR is_header THEN NULL
        WHEN NOT well_formed THEN 'bad_quoting'
        WHEN len(f) <> 14 THEN 'field_count'
        ELSE list_any_value(misfits)
    END AS reason,
    CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN record = '' OR is_header THEN 'skipped'
        ELSE 'loaded'
    END AS outcome
FROM judged
