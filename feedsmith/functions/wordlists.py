"""Default word lists used by the curation rules.

These are the published defaults of the rules; every operator that uses one
takes it as an overridable argument.
"""

# Announcement verbs: a title holding one marks a press-release style article.
ANNOUNCEMENT_VERBS = ("发布", "颁布", "发行", "宣传", "宣布")

# Public-appearance verbs: titles holding one are event coverage, not releases.
APPEARANCE_VERBS = ("现身", "出席")

# Gossip and vulgar categories left out of weak positives.
GOSSIP_CATEGORIES = ("娱乐-八卦", "娱乐-低俗")

# Publisher name endings that mark an institution.
INSTITUTION_SUFFIXES = ("公司", "集团", "医院", "检察院", "公安", "交警", "大队", "支队", "警方",
                        "消防", "法院", "共青团", "信访", "教育局", "酒店", "分行", "资源")

# Words that disqualify a curated title.
BANNED_TITLE_WORDS = ("预警", "驾", "交通", "厨房", "案例", "抓拍", "竟然", "晒", "知识", "支招",
                      "识房", "真相", "解密", "揭秘", "你们", "这些", "错过", "陷阱")

# Words that disqualify a curated publisher.
BANNED_PUBLISHER_WORDS = ("吃", "娱", "媒", "科技", "装修")

# Words that disqualify curated labels.
BANNED_LABEL_WORDS = ("娱乐", "情感", "健康", "车")

# Words that curated labels must all contain.
REQUIRED_LABEL_WORDS = ("社会", "政策")

# Top-level categories left out of the category corpus.
EXCLUDED_CATEGORIES = ("情感", "美文", "风水", "佛教", "彩票", "搞笑", "故事", "育儿", "历史")
