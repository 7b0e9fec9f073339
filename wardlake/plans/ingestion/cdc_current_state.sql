FROM current_labs
