SELECT problem, model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n_cases
FROM confusion
