SELECT layer, globalid, line_no, deliveries, parentglobalid, EditDate FROM current_features
