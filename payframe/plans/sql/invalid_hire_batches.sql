SELECT hire_id, batch_id, roster_id, batch_pos, salary, placement, requested_at FROM hire_batches WHERE placement IS NULL OR placement NOT IN ('front', 'back', 'sorted')
