SELECT uid, problem, flow_id, position AS current_index, completed FROM positions
