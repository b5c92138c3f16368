SELECT * EXCLUDE (so_far_us) FROM slot_stays
