-- The data lines of the price files, typed.
SELECT file_name, line_id,
       CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
            THEN try_cast(cells[1] AS DATE) END AS price_date,
       numbers[2] AS open_price, numbers[3] AS high_price, numbers[4] AS low_price,
       numbers[5] AS close_price, numbers[6] AS adj_close,
       CASE WHEN regexp_full_match(cells[7], '[+-]?\d+')
            THEN try_cast(cells[7] AS BIGINT) END AS volume,
       cells[8] AS ticker
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '[-+.\deE]+') THEN try_cast(cell AS DOUBLE) END
        FOR cell IN cells
    ] AS numbers
    FROM price_cells
)
