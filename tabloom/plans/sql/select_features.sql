WITH selected AS (
    SELECT row_id, problem, holiday, y, measures, ['holiday'] || measures AS known,
           coalesce(num_cols, []) || coalesce(cat_cols, []) AS saved,
           if(len(saved) = 0, known, list_filter(saved, lambda name: list_contains(known, name))) AS feature_names,
           list_value(*COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$')) AS own
    FROM readings LEFT JOIN recipes USING (problem), measure_names
)
SELECT row_id, problem, feature_names,
       [own[list_position(measures, name)] FOR name IN feature_names IF name != 'holiday'] AS numbers,
       if(list_contains(feature_names, 'holiday'), holiday, NULL) AS holiday, y
FROM selected
