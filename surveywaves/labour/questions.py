"""Question keys, answer labels and salary bands of the labour-market survey."""

from surveywaves.spec import Band

TOKEN = "id"
GENDER = "genero"
LEVEL = "nivel"
SALARY_BAND = "faixa salarial"
REGION = "regiao onde mora"
ROLE = "cargo atual"
EDUCATION = "nivel de ensino"
JOB_TITLE = "titulo no cracha"
AGE = "idade"
WEEKLY_HOURS = "horas por semana"
DURATION = "duracao em segundos"
LANGUAGES = "linguagens em uso"
COMMENT = "comentario livre"
USES_LLM = "utilizo llm s para solucionar problemas de negocio"
MODELLING_TASKS = "semana de quem modela"
TECHNOLOGIES = ("python", "r", "sql", "scala", "julia", "rust", "c c c", "sql server")

# A manual alias, because the first wave words the question differently.
WORK_MODEL = "modelo_trabalho"
# Derived column, not a question: the salary estimated from the respondent's band.
SALARY = "salario_estimado"
# Categorical questions whose answer labels may be spelled inconsistently.
CATEGORICAL_QUESTIONS = (
    GENDER,
    LEVEL,
    SALARY_BAND,
    REGION,
    ROLE,
    EDUCATION,
    WORK_MODEL,
    JOB_TITLE,
)

WOMEN, MEN = "Feminino", "Masculino"
# Seniority in career order, and education from lowest to highest.
LEVELS = ("Júnior", "Pleno", "Sênior", "Especialista/Staff+")
MAIN_LEVELS = LEVELS[:3]
DEGREES = (
    "Ensino médio",
    "Estudante",
    "Graduação",
    "Pós-graduação",
    "Mestrado",
    "Doutorado",
)

# Groups with fewer respondents are suppressed from published output.
MIN_GROUP_SIZE = 30

# Monthly salary bands: exact questionnaire label, then estimate, lower bound and upper bound in BRL.
SALARY_BANDS = (
    Band("Menos de R$ 1.000/mês", 500, 0, 1000),
    Band("de R$ 1.001/mês a R$ 2.000/mês", 1500, 1000, 2000),
    Band("de R$ 2.001/mês a R$ 3.000/mês", 2500, 2000, 3000),
    Band("de R$ 3.001/mês a R$ 4.000/mês", 3500, 3000, 4000),
    Band("de R$ 4.001/mês a R$ 6.000/mês", 5000, 4000, 6000),
    Band("de R$ 6.001/mês a R$ 8.000/mês", 7000, 6000, 8000),
    Band("de R$ 8.001/mês a R$ 12.000/mês", 10000, 8000, 12000),
    Band("de R$ 12.001/mês a R$ 16.000/mês", 14000, 12000, 16000),
    Band("de R$ 16.001/mês a R$ 20.000/mês", 18000, 16000, 20000),
    Band("de R$ 20.001/mês a R$ 25.000/mês", 22500, 20000, 25000),
    Band("de R$ 25.001/mês a R$ 30.000/mês", 27500, 25000, 30000),
    Band("de R$ 30.001/mês a R$ 40.000/mês", 35000, 30000, 40000),
    Band("Acima de R$ 40.001/mês", 45000, 40000, None),
)
