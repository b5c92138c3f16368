SELECT * FROM occupancy_changes
