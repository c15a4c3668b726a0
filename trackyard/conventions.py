"""Names, labels and limits shared by the stored charts, reports and folders."""

UNKNOWN = "Unknown"
UNITED_STATES = "United States"
BRAZIL = "Brazil"

# Year range and chart depth covered by the influence study.
FIRST_YEAR = 1960
LAST_YEAR = 2023
CHART_DEPTH = 100

# Genres counted per country of origin, genres tracked in the yearly time series, and all valid genre tags.
STUDIED_GENRES = {
    UNITED_STATES: ("pop", "folk", "rock", "hip hop", "jazz", "rap"),
    BRAZIL: ("pop", "samba", "rock", "sertanejo", "funk", "rap"),
}
SERIES_GENRES = {
    UNITED_STATES: STUDIED_GENRES[UNITED_STATES],
    BRAZIL: ("pop", "rock", "funk", "rap"),
}
KNOWN_GENRES = (
    "pop",
    "folk",
    "rock",
    "hip hop",
    "jazz",
    "rap",
    "samba",
    "sertanejo",
    "funk",
)

# Audio processing limits and rates.
MAX_AUDIO_BYTES = 50 * 1024 * 1024
HEAD_SECONDS = 40
CLIP_SECONDS = 10
ONSET_RATE = 20
LATENT_SIZE = 64

# Components of file names and search queries.
AUDIO_EXTENSIONS = (".mp3", ".wav", ".ogg", ".flac")
TEMP_PREFIX = "temp_"
CLIP_MARKER = "_parte_"
CLIP_EXTENSION = ".mp3"
AUDIO_SEARCH_SUFFIX = " audio"
EMPTY_TITLE = "Título Vazio"

# Similarity thresholds for fair and good title matches.
FAIR_SCORE = 60
GOOD_SCORE = 85


class Status:
    """Status values used in download reports."""

    SUCCESS = "Sucesso"
    VERIFIED = "Sucesso (Verificado)"
    NO_TITLE = "Falha"
    DOWNLOAD_ERROR = "Falha (erro no download)"
    NOT_FOUND = "Falha (vídeo não encontrado)"
    BLANK_ENTRY = "Falha (URL ou Título vazio no CSV)"


class Folder:
    """Folder names in the audio store. A leading ``*`` is a wildcard that matches any prefix."""

    CHART_AUDIO = "downloaded_audios"
    WITH_AUTHOR = "busca_completa"
    TITLE_ONLY = "busca_por_titulo"
    CATALOGUE = (WITH_AUTHOR, TITLE_ONLY)
    CLIPS = "*_divididas"
    SELECTED = "*_com_boa_similaridade"
    PLAYLIST_AUDIO = "audios_baixados"
    BEAT_REPORTS = "resultados_batidas/batidas_boa_similaridade"
