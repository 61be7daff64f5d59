"""DuckDB SQL equivalents of the queries in ``queries.sheets``."""

from motortally.queries.common_sql import MONTH_LIST, count, number, trim_sql

_CELL_CTES = f"""
    header_cells AS (
        SELECT file_id, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS col
        FROM sheet_files
    ),
    named_columns AS (
        SELECT file_id, lower({trim_sql("header")}) AS name, min(col) AS col
        FROM header_cells WHERE {trim_sql("header")} <> '' GROUP BY ALL
    ),
    row_cells AS (
        SELECT file_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col
        FROM sheet_rows
    ),
    filled AS (
        SELECT *, {number("cell")} AS amount FROM row_cells
        WHERE cell NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        )
    ),
    named_cells AS (SELECT * FROM filled JOIN named_columns USING (file_id, col))"""

_IS_MAKER_COLUMN = "(name LIKE '%maker%' OR name LIKE '%manufactur%')"

_LAYOUT_CTES = f"""{_CELL_CTES},
    serials AS (
        SELECT f.file_id, coalesce(c.col, CASE WHEN len(headers) > 0 THEN 1 END) AS serial_col
        FROM sheet_files f LEFT JOIN named_columns c ON c.file_id = f.file_id AND name = 's no'
    ),
    makers AS (
        SELECT file_id, serial_col,
            min(col) FILTER (col <> serial_col AND {_IS_MAKER_COLUMN}) AS maker_col
        FROM serials LEFT JOIN named_columns USING (file_id) GROUP BY ALL
    ),
    choices AS (
        SELECT *, col <> serial_col AND col IS DISTINCT FROM maker_col AS is_free
        FROM makers LEFT JOIN named_columns USING (file_id)
        LEFT JOIN (SELECT DISTINCT file_id, col, true AS has_words FROM filled WHERE amount IS NULL)
            USING (file_id, col)
    ),
    rules AS (
        SELECT file_id, serial_col, maker_col,
            max(col) FILTER (is_free AND name = 'registrations') AS by_exact,
            max(col) FILTER (is_free AND name LIKE '%reg%') AS by_name,
            max(col) FILTER (is_free AND name NOT IN ('year', 'month') AND has_words IS NULL)
                AS by_type,
            (count(*) FILTER (list_contains({MONTH_LIST}, name)))::INT AS month_cols,
            count(*) FILTER (name = 'vehicle_category') > 0 AS has_category
        FROM choices GROUP BY ALL
    ),
    layouts AS (
        SELECT file_id, serial_col, maker_col, coalesce(by_exact, by_name, by_type) AS count_col,
            CASE WHEN by_exact > 0 THEN 'exact' WHEN by_name > 0 THEN 'name'
                WHEN by_type > 0 THEN 'type' ELSE 'none' END AS count_rule,
            month_cols, has_category
        FROM rules
    )"""

TAG_FILE_NAMES = f"""
    WITH lowered AS (
        SELECT *, lower(regexp_replace(file_name, '[^ -~]', '?', 'g')) AS name FROM sheet_files
    )
    SELECT file_id, file_name,
        CASE WHEN name LIKE '%2w%' THEN '2W' WHEN name LIKE '%3w%' THEN '3W'
            WHEN name LIKE '%4w%' THEN '4W' ELSE 'Unknown' END AS vehicle_type,
        TRY_CAST(regexp_extract(name, '20[0-9][0-9]') AS INT) AS year,
        list_position({MONTH_LIST}, regexp_extract(name, array_to_string({MONTH_LIST}, '|')))::INT
            AS month
    FROM lowered
"""

UNION_SHEETS_BY_NAME = f"""
    WITH {_CELL_CTES},
    aligned AS (
        SELECT file_name, file_id, row_no,
            max(cell) FILTER (name = 's no') AS raw_s_no,
            max(cell) FILTER (name = 'maker') AS maker,
            max(cell) FILTER (name = 'manufacturer') AS manufacturer,
            max(cell) FILTER (name = 'vehicle_category') AS vehicle_category,
            max(cell) FILTER (name = 'total reg') AS total_reg,
            max(cell) FILTER (name = 'jan') AS jan,
            count(cell)::INT AS filled_cells
        FROM sheet_rows JOIN sheet_files USING (file_id)
        LEFT JOIN named_cells USING (file_id, row_no)
        GROUP BY ALL
    )
    SELECT file_id, row_no, row_number() OVER (ORDER BY file_name, file_id, row_no) AS s_no,
        * EXCLUDE (file_name, file_id, row_no)
    FROM aligned
"""

SHEET_UNION_CELLS = f"""
    WITH {_CELL_CTES},
    numbered AS (
        SELECT file_id, row_no, row_number() OVER (ORDER BY file_name, file_id, row_no) AS s_no
        FROM sheet_rows JOIN sheet_files USING (file_id)
    )
    SELECT file_id, row_no, s_no, name AS column_name, cell
    FROM numbered JOIN named_cells USING (file_id, row_no)
"""

INFER_MERGED_SCHEMA = f"""
    WITH {_CELL_CTES}
    SELECT name AS column_name, count(DISTINCT file_id) AS file_count,
        count(cell) AS filled_cells, count(amount) AS number_cells,
        (SELECT count(*) FROM sheet_rows JOIN sheet_files USING (file_id)) - count(cell)
            AS null_cells,
        CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(cell) = count(*) FILTER (amount = trunc(amount)) THEN 'integer'
            WHEN count(cell) = count(amount) THEN 'float' ELSE 'text' END AS inferred_type
    FROM named_columns LEFT JOIN filled USING (file_id, col)
    GROUP BY name
"""

RESOLVE_SHEET_COLUMNS = f"WITH {_LAYOUT_CTES} SELECT * FROM layouts"

CLEAN_EACH_SHEET = f"""
    WITH {_LAYOUT_CTES},
    picked AS (
        SELECT r.file_id, r.row_no, maker_col, {number("cells[serial_col]")} AS serial,
            {trim_sql("maker.cell")} AS manufacturer,
            CASE WHEN count_col > 0 THEN {count("cells[count_col]")} END AS registrations
        FROM sheet_rows r JOIN layouts USING (file_id)
        LEFT JOIN filled maker
            ON maker.file_id = r.file_id AND maker.row_no = r.row_no AND maker.col = maker_col
    )
    SELECT file_id, row_no, manufacturer, registrations FROM picked
    WHERE serial IS NOT NULL AND (maker_col IS NULL OR manufacturer <> '')
        AND coalesce(registrations > 0, true)
"""

UNPIVOT_SHEET_MONTHS = f"""
    WITH {_CELL_CTES},
    maker_columns AS (
        SELECT file_id, min(col) AS col FROM named_columns WHERE {_IS_MAKER_COLUMN} GROUP BY file_id
    ),
    makers AS (
        SELECT file_id, row_no, cell AS maker FROM filled JOIN maker_columns USING (file_id, col)
    )
    SELECT file_id, row_no, list_position({MONTH_LIST}, name)::INT AS month, maker,
        coalesce(amount, 0) AS registrations
    FROM sheet_rows JOIN named_columns USING (file_id)
    LEFT JOIN filled USING (file_id, row_no, col)
    LEFT JOIN makers USING (file_id, row_no)
    WHERE list_contains({MONTH_LIST}, name)
"""
