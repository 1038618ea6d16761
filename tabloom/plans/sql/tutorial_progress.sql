SELECT uid, problem, flow_id, position AS current_index,
       list_sort(list_distinct(list_transform(steps[:position], lambda step: step.step_id))) AS done_ids, completed
FROM positions
