SELECT seq, rule_id, hit_rank, score, detail AS alarm_info_detail FROM ${rule_hits}
