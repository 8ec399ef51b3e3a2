SELECT match_id, ent_id, match_ent_id FROM match_reviews WHERE verified = 2
