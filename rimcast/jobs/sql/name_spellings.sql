WITH names AS (
    SELECT player_name AS raw_name FROM box_lines
    UNION ALL
    SELECT player FROM injury_reports
),
spelled AS (
    SELECT
        raw_name,
        strip_accents(raw_name)
            .translate('øđłØĐŁ', 'odlODL')
            .replace('ß', 'ss')
            .replace('æ', 'ae')
            .replace('Æ', 'AE') AS plain_name,
        count(*) AS n_rows
    FROM names
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name
)
SELECT *, count(*) OVER (PARTITION BY plain_name) AS n_spellings FROM spelled
