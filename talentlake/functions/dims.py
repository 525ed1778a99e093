"""Fixed dictionaries and rule tables of the labour-market domain.

These are small literal dimensions: they do not grow with the data, so they
are compiled into expressions (``rules.first_match``) or literal arrays rather
than joined. Every query takes them as parameters; the values here are the
defaults.
"""

from __future__ import annotations

# Skill dictionary matched (case-insensitively, as substrings) against posting
# descriptions to derive a posting's ``requirements`` list, in this order.
SKILL_DICTIONARY: tuple[str, ...] = (
    "Python", "Java", "JavaScript", "TypeScript", "C++", "C#", "Ruby", "PHP", "Go", "Rust",
    "React", "Angular", "Vue", "Node.js", "Django", "Flask", "Spring", "Express",
    "SQL", "MySQL", "PostgreSQL", "MongoDB", "Redis", "Cassandra", "Oracle",
    "AWS", "Azure", "GCP", "Docker", "Kubernetes", "Jenkins", "Git", "CI/CD",
    "Machine Learning", "Deep Learning", "TensorFlow", "PyTorch", "Scikit-learn",
    "REST API", "GraphQL", "Microservices", "Agile", "Scrum", "DevOps",
    "HTML", "CSS", "Bootstrap", "Tailwind", "SASS", "LESS",
    "Linux", "Unix", "Windows", "Mac OS",
    "Pandas", "NumPy", "Matplotlib", "Seaborn",
    "Spark", "Hadoop", "Kafka", "Airflow", "dbt",
    "Tableau", "Power BI", "Looker", "Excel",
    ".NET", "ASP.NET", "Entity Framework",
    "Android", "iOS", "React Native", "Flutter",
    "Selenium", "Pytest", "JUnit", "Jest", "Mocha",
)

# Canonical skill names by alias (keys are lower-case raw names).
SKILL_ALIASES: dict[str, str] = {
    "py": "Python", "python3": "Python",
    "js": "JavaScript", "javascript": "JavaScript", "ecmascript": "JavaScript",
    "ts": "TypeScript", "typescript": "TypeScript",
    "java": "Java", "java8": "Java", "java11": "Java",
    "reactjs": "React", "react.js": "React",
    "nodejs": "Node.js", "node.js": "Node.js",
    "django": "Django", "django-rest-framework": "Django",
    "postgres": "PostgreSQL", "postgresql": "PostgreSQL", "psql": "PostgreSQL",
    "mongo": "MongoDB", "mongodb": "MongoDB",
    "mysql": "MySQL", "mariadb": "MySQL",
    "aws": "AWS", "amazon web services": "AWS",
    "gcp": "Google Cloud", "google cloud platform": "Google Cloud", "google cloud": "Google Cloud",
    "azure": "Azure", "microsoft azure": "Azure",
    "ml": "Machine Learning", "machine learning": "Machine Learning",
    "dl": "Deep Learning", "deep learning": "Deep Learning",
    "nlp": "NLP", "natural language processing": "NLP",
    "git": "Git", "github": "Git", "gitlab": "Git",
    "docker": "Docker", "containerization": "Docker",
    "k8s": "Kubernetes", "kubernetes": "Kubernetes",
}

# Skill category by exact lower-case raw name; anything else is 'Other'.
SKILL_CATEGORY_LISTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Programming Language", ("python", "java", "javascript", "typescript", "c++", "c#", "go", "rust",
                              "ruby", "php", "swift", "kotlin", "scala", "r")),
    ("Framework", ("react", "angular", "vue", "django", "flask", "fastapi", "spring", "express", "node.js",
                   "next.js", "laravel")),
    ("Database", ("postgresql", "mysql", "mongodb", "redis", "elasticsearch", "cassandra", "dynamodb", "oracle",
                  "sql server")),
    ("Cloud Platform", ("aws", "azure", "gcp", "google cloud", "heroku", "digitalocean", "linode")),
    ("AI/ML", ("machine learning", "deep learning", "nlp", "computer vision", "tensorflow", "pytorch",
               "scikit-learn", "keras")),
    ("DevOps", ("docker", "kubernetes", "jenkins", "gitlab ci", "github actions", "terraform", "ansible",
                "circleci")),
    ("Tools", ("git", "jira", "confluence", "slack", "trello", "asana")),
    ("Frontend", ("html", "css", "sass", "tailwind", "bootstrap", "material-ui")),
    ("API/Architecture", ("rest api", "graphql", "grpc", "websocket", "microservices")),
    ("Data Engineering", ("spark", "hadoop", "airflow", "kafka", "flink", "etl", "data pipeline")),
)


def skill_category_map() -> dict[str, str]:
    """Lower-case skill name → category (first list wins)."""
    out: dict[str, str] = {}
    for category, names in SKILL_CATEGORY_LISTS:
        for n in names:
            out.setdefault(n, category)
    return out


# Role category of a posting title (lower-cased), first rule that holds; else 'Other'.
ROLE_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Data Scientist", ("data scientist",)),
    ("Data Engineer", ("data engineer",)),
    ("Data Analyst", ("data analyst",)),
    ("Software Engineer", ("software engineer", "software developer")),
    ("Backend Developer", ("backend", "back end", "back-end")),
    ("Frontend Developer", ("frontend", "front end", "front-end")),
    ("Full Stack Developer", ("full stack", "fullstack", "full-stack")),
    ("DevOps Engineer", ("devops", "sre")),
    ("ML Engineer", ("machine learning", "ml engineer", "ai engineer")),
    ("Product Manager", ("product manager", "pm")),
    ("QA Engineer", ("qa", "test", "quality")),
)

# Coarser role rules of the gold role-by-skill matrix; else 'Other'.
MATRIX_ROLE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Data Scientist", ("scientist",)),
    ("ML Engineer", ("machine learning", "ml engineer")),
    ("Data Engineer", ("data engineer",)),
    ("Data Analyst", ("analyst",)),
)

# Job category of a live posting title (lower-cased); else 'Other'.
LIVE_JOB_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Software Development", ("software engineer", "developer", "programmer")),
    ("Data Science", ("data scientist", "data analyst", "data engineer")),
    ("Management", ("product manager", "project manager")),
    ("Design", ("designer", "ui", "ux")),
    ("DevOps", ("devops", "sre", "infrastructure")),
)

# Category of a live skill name (lower-cased) by substring; else 'Other'.
LIVE_SKILL_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Programming Language", ("python", "java", "javascript", "c++", "c#", "go", "rust")),
    ("Framework", ("react", "angular", "vue", "django", "flask", "spring")),
    ("Database", ("sql", "mysql", "postgresql", "mongodb", "redis")),
    ("Cloud/DevOps", ("aws", "azure", "gcp", "docker", "kubernetes")),
    ("AI/ML", ("machine learning", "data science", "tensorflow", "pytorch")),
)

# Location standardisation on lower(location), first match; else the trimmed location.
LOCATION_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Remote", ("remote",)),
    ("India", ("india",)),
    ("United States", ("usa", "united states")),
    ("United Kingdom", ("uk", "united kingdom")),
)

# Experience level of a posting on lower(text); else 'Not Specified'.
EXPERIENCE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Entry", ("entry", "junior")),
    ("Mid", ("mid", "intermediate")),
    ("Senior", ("senior",)),
    ("Lead", ("lead", "principal")),
)

# Currency conversion to USD: divide INR, multiply GBP, others unchanged.
INR_PER_USD = 83.0
USD_PER_GBP = 1.27

# Seniority level of a title keyword, checked in this order; the last contained keyword wins.
SENIORITY_LEVELS: tuple[tuple[str, int], ...] = (
    ("intern", 1), ("junior", 2), ("associate", 3), ("mid", 4), ("senior", 5),
    ("lead", 6), ("principal", 7), ("director", 8), ("vp", 9), ("c-level", 10),
)

# Skill synonyms used when matching a person's skills to role profiles (lower-case).
SKILL_SYNONYMS: dict[str, str] = {
    "ml": "machine learning",
    "ai": "machine learning",
    "js": "javascript",
    "reactjs": "react",
    "react.js": "react",
    "node.js": "node.js",
    "nodejs": "node.js",
    "sql": "sql",
    "postgresql": "postgresql",
    "git": "git",
    "aws": "aws",
    "amazon web services": "aws",
    "gcp": "google cloud",
    "google cloud": "gcp",
    "ts": "typescript",
    "mle": "ml engineer",
}

# Keywords that make a word trigram look like a skill phrase.
NGRAM_KEYWORDS: tuple[str, ...] = ("python", "java", "sql", "aws", "docker", "react", "node")

# Market salary fallbacks (min, median, max) by exact role when no posting states a salary.
SALARY_FALLBACKS: dict[str, tuple[float, float, float]] = {
    "Data Scientist": (800000.0, 1200000.0, 1600000.0),
    "Data Engineer": (700000.0, 1000000.0, 1400000.0),
    "Data Analyst": (400000.0, 600000.0, 800000.0),
    "Backend Developer": (600000.0, 900000.0, 1300000.0),
    "Frontend Developer": (500000.0, 800000.0, 1200000.0),
}
DEFAULT_SALARY_FALLBACK: tuple[float, float, float] = (500000.0, 800000.0, 1200000.0)
