SELECT row_id, problem, coalesce(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$'), 0)
FROM readings
